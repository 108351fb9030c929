"""Operators that prepare text for training language models.

Every operator reads only the columns named in its arguments.  Other columns,
whatever they are called, neither disturb it nor appear in its result; join on
the id to get them back.  An empty table gives an empty result.
"""
