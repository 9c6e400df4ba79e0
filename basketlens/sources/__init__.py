"""Readers and writers for the segmentation inputs and outputs."""
