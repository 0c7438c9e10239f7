"""Religious institutions compared with all other donors."""
