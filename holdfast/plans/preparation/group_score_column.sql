CASE WHEN count(score) = count(*) THEN avg(score) / if(count(*) > 1, sqrt(0.55), 1) END
