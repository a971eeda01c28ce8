"""Named jobs: each takes a session and the folder of input tables and returns its result.

Jobs that write (state tables, published messages, reports) write to a new folder
under the session's shared working folder and return a read of what they wrote.
"""
