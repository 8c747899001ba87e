"""House sales and listings: preprocessing, feature screening, price models and learning curves."""
