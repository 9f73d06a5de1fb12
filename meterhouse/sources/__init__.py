"""Source readers and table storage. Nothing outside this package accesses files directly."""
