SELECT * EXCLUDE (layout, n_samples) FROM {air_statistics_by_layout} WHERE layout = 'both'
