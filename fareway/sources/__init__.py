"""Readers and writers of the pipeline's storage layers."""
