"""Structured Streaming jobs.

Each job reuses the batch transform of its data set, so a stream and a
batch run over the same input give the same rows.  Every query keeps a
checkpoint: a stop and restart resumes after the last committed batch, and
the file sinks commit exactly once, so no file's rows are lost or repeated.

Appending jobs write to a catalog table through the file sink.  Running
aggregates (per minute, per user) keep their counts in the state store with
no watermark, so late records still count; each micro-batch appends the rows
it changed, and a view shows the latest row of every key.
"""
