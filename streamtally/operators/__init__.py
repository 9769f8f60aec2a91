"""DataFrame -> DataFrame transformations; each works on batch and stream input
unless its docstring says it needs a whole table (windows, sketches)."""
