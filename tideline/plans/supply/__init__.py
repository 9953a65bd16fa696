"""Supply: stock lots, suppliers, allocations of sold items, scores and costs."""
