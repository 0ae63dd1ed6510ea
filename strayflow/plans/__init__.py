"""End-to-end batch jobs composed from sources and operators. Each takes its inputs and output paths as arguments."""
