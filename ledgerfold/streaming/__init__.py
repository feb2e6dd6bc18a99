"""Keeping the sales fact and its aggregates current from streams of
arriving order headers and lines, restartable from a checkpoint."""
