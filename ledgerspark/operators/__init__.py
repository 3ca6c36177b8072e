"""DataFrame transformations: the ledger's data work, account by account at once."""
