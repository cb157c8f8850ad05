"""Storage and atomic publishing of job outputs.

This package never overwrites a file. It deletes only the temporary files in a ``ScratchSpace``
created by the same job.
"""
