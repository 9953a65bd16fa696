"""Vectors, URLs and quoted messages, on rows made up for the tests."""

import numpy as np

from tideline.llm import quotes, urls, vectors


def test_near_duplicate_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + random.normal(size=16) * 0.04).tolist(), i % 2) for i in range(240)]
    rows += [(240 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, rows[0][1][:8]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(310, rows[0][1], None)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 300}
    links = {i: set() for i, _, _ in rows}
    for i, x in usable.items():
        links[i] = {j for j, y in usable.items() if j != i and rows[j][2] == rows[i][2] and x @ y >= 0.98}
    group = {i: i for i in links}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_cascade_is_exact_for_every_key(spark):
    keys = spark.range(3000).selectExpr("concat('k', id) as key", "id % 7 = 0 as listed")
    cascade = urls.FilterCascade.build(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(keys["key"]) != keys["listed"]).isEmpty()


def test_url_verdicts(spark):
    rules = (urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"))
    cases = {"http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "example.com/en/", "block"),
             "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://best-casino.org": ("best-casino.org", "", None, "block"),
             "http://a.com?x=/": ("a.com", "", None, "allow"), "no scheme": ("", "", None, "allow"),
             None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(pages, rules).collect()}
    assert found == cases
    assert urls.judged_urls(pages.limit(0), rules).count() == 0
    assert {r.rule for r in urls.judged_urls(pages, ()).collect()} == {None}


def test_hosts_living_on_paid_links_are_blocked(spark):
    rows = [(f"http://farm.org/{i}?{'ref=x' if i < 4 else 'page=2'}",) for i in range(6)]
    rows += [(f"http://half.org/{i}?{'a=1&ref=x' if i < 3 else 'href=x'}",) for i in range(6)]
    rows += [("http://few.org/?ref=x",)] * 4 + [("?ref=x",)] * 6 + [(None,)] * 6
    found = urls.judged_urls(spark.createDataFrame(rows, "url string"), ())
    assert {r.host for r in found.where("verdict = 'block'").collect()} == {"farm.org"}


def test_many_hosts_are_dealt_over_several_cascades(spark):
    pages = spark.range(2000).selectExpr("concat('http://h', id, '.org/') as url", "'mine' as listed", "id as key", "0 as part",
                                         "'old' as rule")
    hosts = spark.range(2000).selectExpr("concat('h', id, '.org') as host", "id % 3 = 0 as listed")
    found = urls.judged_urls(pages, (), hosts, most_filter_bytes=64)
    assert found.columns == ["url", "listed", "key", "part", "rule", "host", "path", "verdict"]
    assert {(r.key, r.verdict, r.listed, r.rule) for r in found.collect()} == {
        (i, "allow" if i % 3 else "block", "mine", None) for i in range(2000)}


def test_replies_are_linked_and_lose_their_quotes(spark):
    # Made-up mails.
    rows = [(1, "Lunch at noon?"), (2, "Fine.\n\n> lunch  at NOON?"), (3, "Where?\n\n> Fine.\n>\n> > Lunch at noon?"),
            (4, "Another matter"), (5, "> never sent\nHello"), (6, None), (7, "Fine.\n> Another matter")]
    found = {r.message_id: (r.thread_id, r.parent_id, r.depth, r.text)
             for r in quotes.linked_replies(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None, 0, "Lunch at noon?"), 2: (1, 1, 1, "Fine."), 3: (1, 2, 2, "Where?"),
                     4: (4, None, 0, "Another matter"), 5: (5, None, 0, "Hello"), 6: (6, None, 0, ""), 7: (4, 4, 1, "Fine.")}


def test_common_phrases_do_not_join_threads(spark):
    # Made-up mails.
    rows = [(1, "Lunch?"), (2, "Fine.\n> Lunch?"), (3, "Dinner?"), (4, "Fine.\n> Dinner?"), (5, "Great.\n> Fine."),
            (6, "Where?\n> Fine.\n> > Lunch?"), (7, "Fine.\n\nThe bill is paid."), (8, "Fine."),
            (9, "Good.\n> Fine.\n\n> The bill is paid.\n\n> Bye")]
    table = spark.createDataFrame(rows, "message_id long, text string")
    found = {r.message_id: (r.thread_id, r.parent_id) for r in quotes.linked_replies(table).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 2), 7: (7, None),
                     8: (8, None), 9: (7, 7)}


def test_latest_origins_of_a_phrase_in_every_message(spark):
    # Made-up mails: pairs of a phrase and its answer.
    table = spark.range(2000).selectExpr("id as message_id", "if(id % 2 = 0, 'Thanks', 'Bye\n> thanks') as text")
    found = quotes.linked_replies(table)
    assert found.where("not parent_id <=> if(message_id % 2 = 0, null, message_id - 1)").isEmpty()


def test_replies_to_missing_and_empty_messages_keep_their_thread(spark):
    # Made-up mails; the third of the first thread is missing, the second of the other is empty.
    rows = [(1, "Lunch?"), (2, "Fine.\n> Lunch?"), (4, "See you.\n> At noon.\n> > Fine.\n> > > Lunch?"),
            (5, "Dinner?"), (6, "> Dinner?"), (7, "Hello?\n> \n> > Dinner?"), (8, "So?\n> Gone.\n> > > Dinner?")]
    table = spark.createDataFrame(rows, "message_id long, text string")
    found = {r.message_id: (r.thread_id, r.parent_id) for r in quotes.linked_replies(table).collect()}
    assert found == {1: (1, None), 2: (1, 1), 4: (1, 2), 5: (5, None), 6: (5, 5), 7: (5, 6), 8: (5, 6)}
