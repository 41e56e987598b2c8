"""Structured Streaming jobs that keep ledgers and reports current as rows and files arrive.

Each job reads its sources with ``readStream``, keeps its progress in a checkpoint folder
(so a restart resumes without double counting) and writes each micro-batch idempotently:
either a full aggregate snapshot per batch, or appends published under the batch id.
"""
