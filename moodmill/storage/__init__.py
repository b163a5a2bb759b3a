"""Output storage: published runs, scratch tables, CSV files and keyed collections."""
