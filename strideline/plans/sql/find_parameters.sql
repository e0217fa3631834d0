SELECT seq, name, slug FROM parameters WHERE contains(slug, '%')
