"""Jobs and queries: plans composed from the operators, plus their I/O."""
