SELECT * EXCLUDE (version_number) FROM {numbered_versions}
