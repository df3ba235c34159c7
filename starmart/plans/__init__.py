"""The travel booking mart assembled from the generic operators.

``schemas`` declares the source tables, ``mart`` builds dimensions and facts,
``checks`` the declared data checks, ``history`` the customer and hotel
histories, ``reports`` the top-10 and diagnostic reports, ``landing`` the
landed-file readers, and ``queries`` exposes each as a function of
``(spark, root)`` over a folder of source Parquet tables.
"""
