"""Scalable query plan patterns: size-checked broadcasts, salting, ranking and checkpoints."""
