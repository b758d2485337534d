"""Reading survey tables and loading upload batches."""
