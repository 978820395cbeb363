"""DataFrame-to-DataFrame building blocks of the job ledger."""
