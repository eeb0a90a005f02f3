"""DataFrame -> DataFrame operators: GPS cleaning, cells, layout, enrichment, index, typed cells."""
