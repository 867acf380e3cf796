"""District winner prediction with MLlib: features, data splits, classifiers and evaluation."""
