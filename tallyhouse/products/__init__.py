"""Market basket analysis: product pairs, frequent itemsets, centrality and communities."""
