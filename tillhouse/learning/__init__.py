"""Customer machine learning models: segmentation, repeat purchases, recommendations and lifetime value."""
