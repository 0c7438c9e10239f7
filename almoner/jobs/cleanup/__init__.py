"""Clean raw opportunities into a ledger of closed, unreversed payments."""
