"""Reading the stored tables and exports, and writing ledger versions."""
