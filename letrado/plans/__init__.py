"""The lake's named tables and reports, composed from the generic operators."""
