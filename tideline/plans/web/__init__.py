"""Web analytics: the event table, visitors, funnels, pages, sessions and purchases."""
