SELECT seq, name, slug FROM parameters
WHERE regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(slug, '%', 'pct'), '<', '_lt'), '+', 'plus'), '[()]', '', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g')
      IN ({metric_names})
