"""Models and distributed training."""
