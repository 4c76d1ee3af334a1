-- The score of a target t and a partner p.
list_sum([coalesce(len(list_intersect(s[1], s[2])) / nullif(len(list_distinct(s[1] || s[2])), 0), 0)
          FOR s IN [[t.names, p.names], [t.urls, p.urls], [t.pages, p.pages]]])
