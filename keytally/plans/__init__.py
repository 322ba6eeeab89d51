"""Batch jobs that chain operators into pipelines and write the results to an output directory."""
