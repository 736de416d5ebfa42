"""Jobs that write: loads, ledger runs, the gate and whole deliveries."""
