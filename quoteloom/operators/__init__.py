"""DataFrame -> DataFrame operators of the quote pipeline."""
