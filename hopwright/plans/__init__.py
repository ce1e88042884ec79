"""Execution utilities for graph workloads: checkpointing, partitioning and skew handling."""
