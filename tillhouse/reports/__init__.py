"""Sales, plan attainment and assortment reports, implemented as DataFrame transformations."""
