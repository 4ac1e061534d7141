"""Writers for the text files of a benchmark."""
