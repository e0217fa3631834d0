SELECT seq, name, slug FROM parameters WHERE slug IS NOT NULL
