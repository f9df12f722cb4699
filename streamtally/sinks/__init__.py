"""Output sinks. Every table supports a single writer and any number of concurrent readers."""
