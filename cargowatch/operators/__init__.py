"""DataFrame operators over the domain tables.

Each operator takes a :class:`cargowatch.model.Tables` bundle (plus its
parameters) and returns a lazy DataFrame; nothing here triggers an action.
"""
