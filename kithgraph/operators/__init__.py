"""DataFrame transformations for friend lists, profiles and change logs."""
