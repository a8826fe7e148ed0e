"""Structured Streaming jobs over the driver event stream and the booking
change log.

Every job reads a folder of arriving files with a declared schema, keeps its
progress in a checkpoint folder (restarts resume exactly where they stopped)
and writes either an append-only table or a keyed table upserted per
micro-batch.  Repeated deliveries of a document are dropped by its id, however
late they arrive; jobs that finalise by event time drop what is later than their
watermark.
"""
