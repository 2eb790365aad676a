"""Writers: the history table, topic folders and file exports."""
