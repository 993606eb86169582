"""Reading and writing the play log, broker topics, hand-off messages and stored tables."""
