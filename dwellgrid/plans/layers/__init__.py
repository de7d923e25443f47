"""Grid layer maintenance: validation, the cell directory, edits and exchange formats."""
