"""Structured Streaming jobs over uploads, customer updates and payments.

Each job is a module with ``start``, which returns its running queries, and ``read``, which returns its stored
result. Checkpoints are stored in the job's output directory, so restarting with the same directory resumes the job.
With a trigger interval ``every``, such as ``"1 minute"``, a job keeps running; otherwise it stops after processing
all available data.

No job drops late data: results depend only on which rows have arrived, not on when. Stored state depends on the
job's rules, so resuming with different rules is an error.
"""
