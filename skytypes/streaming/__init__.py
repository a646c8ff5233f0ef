"""Structured Streaming jobs that process readings as they arrive.

They take the same arguments as the batch jobs in :mod:`skytypes.plans`, plus a ``feed`` that
defines the streaming source. By default they process the ``readings`` table and return the table
they maintain. When restarted with the same ``output``, they resume where they stopped.
"""
