"""Column expressions of the literacy indicators (``Column -> Column``)."""
