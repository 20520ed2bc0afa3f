"""Clean raw export records: standardise fields, recover missing values and validate the resulting sales."""
