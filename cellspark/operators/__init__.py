"""DataFrame-to-DataFrame operators of the import and QC service.

Every group, window and join keys on ``sample_id`` as well as the cell or gene,
because a cell ID is unique only inside its sample.
"""
