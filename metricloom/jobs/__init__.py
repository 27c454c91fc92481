"""Batch jobs to be run by a scheduler.

Each job validates its inputs, takes its logical run time as an argument, and writes named tables to an
``output`` directory. Jobs are idempotent: a rerun, even after a partial failure, duplicates no rows or messages.
Each job returns its main table as stored.
"""
