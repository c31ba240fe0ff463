"""DataFrame-to-DataFrame operators: pair lines, baskets, itemsets, pruning rules, estimates."""
