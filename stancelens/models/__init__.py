"""Models trained on message tokens. Inputs need ``message_id`` and ``tokens_clean`` columns."""
