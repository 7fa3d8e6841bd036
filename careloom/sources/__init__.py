"""Export readers and the snapshot store."""
