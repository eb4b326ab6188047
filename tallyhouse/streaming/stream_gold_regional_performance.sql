SELECT * FROM gold_regional_performance
