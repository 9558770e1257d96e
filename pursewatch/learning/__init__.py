"""Models trained on the ledger, and language model integrations."""
