"""The gift ledger: amount and date parsing, and giving patterns over time."""
