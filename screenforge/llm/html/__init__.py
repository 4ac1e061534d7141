"""Main content extraction for web pages, using gradient-boosted trees to classify DOM nodes."""
