SELECT * EXCLUDE (data_split) FROM {finite_panels} WHERE data_split = 'train'
