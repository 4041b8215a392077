"""End-to-end jobs that read input paths and write to an output folder.

Malformed lines go to ``quarantine/<source>`` in the output folder, or fail the job in strict mode.
"""
