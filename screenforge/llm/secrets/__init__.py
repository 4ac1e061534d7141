"""Finding credentials in text through a trigram index, with SQL functions alone."""
