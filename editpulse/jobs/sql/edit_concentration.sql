SELECT lon, lat, new_features, ln(1 + all_feats) AS marker_size FROM {{period_edits}}
