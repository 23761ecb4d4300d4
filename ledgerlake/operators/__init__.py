"""DataFrame -> DataFrame building blocks. Each takes the ledger (or a change
batch) as a DataFrame and keys every grouping, window and join by ledger_id."""
