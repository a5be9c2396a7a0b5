"""Reading the extract and writing staging and target tables."""
