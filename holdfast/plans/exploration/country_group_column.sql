CASE WHEN country IN ('US', 'CA') THEN 'North America'
     WHEN country IN ('GB', 'DE', 'FR') THEN 'Western Europe'
     WHEN country = 'JP' THEN 'Asia'
     ELSE coalesce(country, '-na-') END
